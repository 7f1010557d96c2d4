SELECT user_id, printed, answer_speed FROM printed_speeds
