"""Writers: CSV and text files, JDBC tables, topics and the keyed store."""
