"""DataFrame-to-DataFrame operators: cleaning, levels, profiles, wind, monitoring, maps."""
