"""Finance, retail and restaurant reporting on Apache Spark."""
