"""The jobs: adapters, database build, enrichment, reports and audits."""
