"""dukaflow: a PySpark engine that turns shop sales lines into a star schema.

Sales lines arrive either as a table (one row per invoice line) or as a
change-data-capture topic of JSON records.  The engine decodes them, derives
calendar parts, and builds one fact table and six dimension tables:

    sales            amount and weight per invoice, product and date
    invoices         amount per invoice, date and customer
    logistics        weight per invoice, customer and delivery location
    inventory_track  units sold per product and date
    time             one row per date with the latest time of day
    customer         latest attributes per customer id
    products         latest name and weight per product code

The same operators run in batch and in restartable Structured Streaming jobs,
and the warehouse copy is published as one consistent snapshot.

Subpackages:
    functions  column expressions (invoice keys, date and time decoding, ...)
    sources    table, catalog and topic readers
    operators  DataFrame -> DataFrame transformations
    sinks      versioned table store, warehouse publishing, catalog DDL
    streaming  Structured Streaming jobs
    plans      end-to-end batch jobs composed from the above
    jobs       one function per named query, taking (spark, tables_dir)
"""

__version__ = "0.1.0"
