"""Feed ingestion: text formats, validation, reconciliation and school name normalization."""
