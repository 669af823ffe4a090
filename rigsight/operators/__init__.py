"""DataFrame-to-DataFrame operators.  Each works on all wells at once."""
