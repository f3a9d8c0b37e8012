"""DataFrame-to-DataFrame transformations. They publish no output and never depend on the current time."""
