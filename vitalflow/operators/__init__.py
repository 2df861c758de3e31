"""DataFrame -> DataFrame operators: de-duplication, metrics, sleep, workouts, reports."""
