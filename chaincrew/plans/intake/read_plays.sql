SELECT * REPLACE (if(isnan(epa), NULL, epa) AS epa, if(isnan(fg_make_prob), NULL, fg_make_prob) AS fg_make_prob,
                  if(isnan(sharp_rerun), NULL, sharp_rerun) AS sharp_rerun),
       year AS season
FROM plays
WHERE year BETWEEN 2014 AND 2022
