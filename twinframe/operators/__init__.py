"""DataFrame transformations for pages, documents, schemas and readings."""
