"""Jobs: compositions of operators over named tables, one function per job."""
