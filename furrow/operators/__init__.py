"""DataFrame -> DataFrame transforms. Each works on batch input and, where the operator allows, on streams."""
