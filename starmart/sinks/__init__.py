"""Dataset writers: gated replace, append, slice replace, sorted and bucketed layouts."""
