"""Ready-made reports and jobs as functions of (spark, folder of tables)."""
