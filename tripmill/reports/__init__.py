"""Reports on valid trips: demand, fares, traffic and fleet size."""
