"""DataFrame -> DataFrame building blocks: cleaning, statistics, demand and staffing."""
