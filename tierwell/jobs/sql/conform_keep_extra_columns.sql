SELECT * EXCLUDE (period, held_in) FROM delivered WHERE held_in = 'trips_extended'
