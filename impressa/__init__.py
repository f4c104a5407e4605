"""impressa: a Spark-native planner for advertising inventory.

Forecast supply per placement, hour and geography comes in together with
the campaigns eligible for each cell; impressa prepares the slices, derives
supply caps, budgets and soft goals, allocates impressions with an exact
distributed max-flow, assembles and publishes the buying plan, and audits a
published plan against its input.  Every step is a DataFrame transformation.
"""

__all__ = ["session"]
