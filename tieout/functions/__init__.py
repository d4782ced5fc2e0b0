"""Column expressions for names, emails, keys, collections and the similarity score."""
