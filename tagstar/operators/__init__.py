"""DataFrame operators: normalisation, reports, quality rules, windows, nesting,
change history, tag cleanup, audio ingest, estimates and clustering."""
