"""Models that impute missing values in twins and readings, trained and applied on the cluster."""
