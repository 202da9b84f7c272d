"""Table readers, the JDBC extraction and the job stores."""
