"""paylake: a bronze/silver/gold payments warehouse built on Spark DataFrames.

Raw customer, merchant, transaction and transaction-log tables go through three
layers: bronze keeps every delivered row, silver keeps the newest valid version
of each key (quarantining the rest with a reason), and gold is a star schema
with validations and business reports. Every step is a DataFrame function, so
Catalyst plans the work and it scales with the cluster.
"""

__version__ = "0.1.0"
