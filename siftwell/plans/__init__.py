"""The jobs of each dataset, built from the operators: intake gate, orders
validation, profiling and cleaning, customer / payment / stock checks, full
runs into the warehouse targets, load strategies, reports, run and audit
summaries. Query functions take ``(spark, data_dir)``."""
