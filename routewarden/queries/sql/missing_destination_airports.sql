SELECT * FROM routes ANTI JOIN airports ON airport_id = destination_airport_id
