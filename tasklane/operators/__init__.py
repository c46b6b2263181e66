"""DataFrame operators: paging, views, checks, workflow writes, payments, ingest."""
