"""Jobs and packaged queries: compositions of operators over a data folder."""
