"""Column builders shared by the operators: addresses, versions, documents, labels."""
