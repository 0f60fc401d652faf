"""DataFrame -> DataFrame building blocks of the registry jobs."""
