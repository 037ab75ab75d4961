"""Jobs built from the base tables: sales queries, cleaning, scoring, model, reports."""
