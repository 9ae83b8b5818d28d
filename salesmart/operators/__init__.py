"""DataFrame operators: star schema, reports, analyses, audits, loading checks, approximate aggregates, identity and models."""
