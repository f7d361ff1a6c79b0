"""Train/holdout split for labelled rows."""

# Hold out every fifth record so that predictions can be evaluated on unseen rows.
_HOLDOUT_PREDICATE = "record_id % 5 = 0"


def is_training_row_sql(label: str) -> str:
    """Return a SQL predicate for rows that have a non-null `label` and are not held out."""
    return f"({label} IS NOT NULL AND NOT {_HOLDOUT_PREDICATE})"
