"""Write audit log entries for account updates and reconstruct account history from them."""
