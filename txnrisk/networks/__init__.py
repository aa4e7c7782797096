"""Risk propagation across networks of linked accounts and merchants."""
