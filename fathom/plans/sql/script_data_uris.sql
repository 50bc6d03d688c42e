SELECT path, 'data:text/plain;base64,' || to_base64(encode(content)) AS uri FROM sql_scripts
