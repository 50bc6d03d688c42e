"""Readers: declared-schema table scans, file catalogues, landing loads, XML and workbook sources."""
