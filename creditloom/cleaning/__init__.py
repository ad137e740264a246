"""Clean the four entities, write the results and audit every dropped row."""
