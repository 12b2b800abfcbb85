SELECT id AS actor_id, * EXCLUDE (collection, id) FROM first_people WHERE collection = 'actor_details'
