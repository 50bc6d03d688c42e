"""Writers that never overwrite what a plan still reads: each writes to a path of its own run."""
