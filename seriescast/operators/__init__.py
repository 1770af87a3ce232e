"""DataFrame-to-DataFrame transformations; nothing here reads or writes storage."""
