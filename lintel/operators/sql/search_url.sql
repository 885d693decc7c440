SELECT search_id,
       'https://listings.example/for-sale/property/' || location || '/?beds_min=' || minimum_beds
           || '&is_retirement_home=false&is_shared_ownership=false' AS url
FROM searches
