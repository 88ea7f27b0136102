-- uses: user_sequences
SELECT
    user_id,
    place::INTEGER AS place,
    [if(earlier >= 1, movie_ids[earlier], 0) FOR earlier IN range(place - 10, place)] AS history,
    movie_ids[place] AS target_id
FROM (SELECT *, unnest(range(2, seq_length + 1)) AS place FROM user_sequences)
