"""Jobs, one module per subject; each offers core DataFrame functions and
``*_job(spark, base_dir)`` wrappers over the stored tables."""
