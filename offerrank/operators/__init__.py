"""DataFrame transformations and fitted stages. They depend on table schemas, but not on storage locations."""
