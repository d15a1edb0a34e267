"""Retail invoice analytics: cleaning, best sellers, baskets, returns and customers."""
