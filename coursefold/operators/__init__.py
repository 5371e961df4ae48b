"""DataFrame-to-DataFrame operators of the harvest, recommend and browse jobs."""
