"""relaywatch: Spark jobs for auditing remote Spark sessions.

The library reads the logs a remote-session service keeps -- credential
files, session requests, bridge tunnels, relayed frames and the statements
sent over each session -- and turns them into reports, audits and curated
tables.  Every job is a function from a SparkSession (and the folder that
holds the tables) to a DataFrame, expressed with the DataFrame and SQL API
so Catalyst plans it and the work scales with the cluster.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
