"""fleetlens: Spark jobs over the inventory, network and operations tables of a
bare-metal server fleet run by a deployment service.

Every job reads whole tables and works on all clusters at once.  Operators are
DataFrame-to-DataFrame functions; ``run_*`` functions read the tables under a
base folder and apply one operator with its default parameters.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
