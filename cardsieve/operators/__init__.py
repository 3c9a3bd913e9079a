"""DataFrame transformations that are independent of storage paths and compatible with ``df.transform``."""
