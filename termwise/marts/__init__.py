"""Reports for finance, account management, marketing, product and leadership."""
