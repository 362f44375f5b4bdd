"""DataFrame transformations. They take no paths and are independent of the storage layer."""
