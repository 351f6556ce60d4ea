"""Named jobs: each takes ``(spark, folder)``, where the folder holds the input tables."""
