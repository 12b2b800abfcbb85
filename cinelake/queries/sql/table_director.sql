SELECT id AS director_id, * EXCLUDE (collection, id) FROM first_people WHERE collection = 'director_details'
