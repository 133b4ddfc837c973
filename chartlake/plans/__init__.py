"""The chart, shop, quality and upload views, and the whole jobs built from them."""
