"""Reports on campaigns, accounts and the quality of the response data."""
