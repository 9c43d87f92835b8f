"""Clean raw sales, hospital and job-posting exports with Spark, and report on them."""
