SELECT * FROM routes ANTI JOIN airlines USING (airline_id)
