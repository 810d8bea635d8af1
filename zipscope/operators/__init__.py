"""DataFrame -> DataFrame operators the jobs are made of."""
