FROM filled_state
