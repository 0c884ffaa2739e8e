"""DataFrame-to-DataFrame steps of the cleaning, modelling, reporting and audit jobs."""
