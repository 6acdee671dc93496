"""DataFrame-to-DataFrame operators of the change flow."""
