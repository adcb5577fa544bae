"""End-to-end jobs built from the operators: the configured-schema cleansing
job, the rule-driven job, the schemaless enrichment job, counters, table
loads and the reports computed from cleansed events."""
