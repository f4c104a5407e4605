"""DataFrame operators of the planner: preparation, budgets, caps and goals,
allocation, audits and data-quality reports."""
