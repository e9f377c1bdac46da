"""Reports over a warehouse folder, one function of (spark, tables_dir) each."""
