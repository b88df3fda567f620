"""Win-loss records and ratings computed from final scores alone."""
