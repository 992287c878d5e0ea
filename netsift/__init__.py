"""netsift: fleet-wide network-operations analytics on Apache Spark.

The package turns saved device output, asset-database extracts, management-API
responses, authentication logs and probe results into tables, and answers
fleet-wide questions over them with DataFrame and Structured Streaming jobs.

Layout:
    sources    declared schemas, table readers, capture and input-file loaders, sinks
    functions  column expressions (MAC, mask and octet rules, durations, codes, JSON)
    operators  reusable DataFrame operators (per-key selection, ordered positions,
               running totals, block grouping, checked broadcast, cooldown scan)
    plans      the jobs, grouped by domain (access, cli, dhcp, ledger, inventory,
               endpoints, changes, probes)
    streaming  the continuous forms of the probe and MAC-ledger jobs
    queries    one function per named report, taking (spark, base_dir)
    jobs       scheduled runs that compute and write report outputs
"""

__version__ = "0.1.0"
