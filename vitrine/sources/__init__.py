"""Readers for the catalogue feed, the delivery log and stored fact tables."""

from vitrine.sources.catalogue import (feed_lines, read_catalogue_csv,
                                       read_catalogue_rows, read_feed_files,
                                       read_product_facts)

__all__ = ["feed_lines", "read_catalogue_csv", "read_catalogue_rows",
           "read_feed_files", "read_product_facts"]
