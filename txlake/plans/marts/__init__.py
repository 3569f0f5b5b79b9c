"""Gold layer: the dimensional model and the KPIs queried by the operations team."""
