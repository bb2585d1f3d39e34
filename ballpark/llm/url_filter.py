"""Allow and block decisions for URLs: listed rules first, a learned score for the rest.

The score is a logistic regression on hashed character n-grams of host and path. It learns from a small
table of labelled URLs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Pages worth reading: reference works, news, science, public bodies, code, shops, clubs and personal sites.
ALLOWED_URLS = """
en.wikipedia.org/wiki/Photosynthesis  de.wikipedia.org/wiki/Donau  fr.wiktionary.org/wiki/maison  www.gutenberg.org/ebooks/1342
www.britannica.com/science/plate-tectonics  plato.stanford.edu/entries/kant/  arxiv.org/abs/1706.03762  www.nature.com/articles/s41586-020-2649-2
pubmed.ncbi.nlm.nih.gov/31978945/  www.nasa.gov/missions/voyager-1/  www.noaa.gov/education/weather  www.gov.uk/renew-driving-licence
www.bundestag.de/parlament/geschichte  www.service-public.fr/particuliers/vosdroits/F1341  www.who.int/news-room/fact-sheets/detail/malaria  europa.eu/youreurope/citizens/travel/
www.bbc.co.uk/news/world-europe-60506682  www.theguardian.com/environment/2021/nov/05/forests  www.lemonde.fr/planete/article/2020/06/12/climat.html  elpais.com/cultura/2019-04-02/un-museo.html
www.spiegel.de/wissenschaft/mensch/a-1201234.html  www.reuters.com/markets/europe/  apnews.com/article/elections-senate-vote  www.npr.org/sections/health-shots/
docs.python.org/3/library/re.html  developer.mozilla.org/en-US/docs/Web/HTML  stackoverflow.com/questions/11227809/  github.com/torvalds/linux/blob/master/README
spark.apache.org/docs/latest/sql-programming-guide.html  www.postgresql.org/docs/current/indexes.html  kubernetes.io/docs/concepts/  doc.rust-lang.org/book/ch04-01.html
www.mit.edu/research/  www.ox.ac.uk/admissions/undergraduate  www.uni-heidelberg.de/de/studium  ocw.mit.edu/courses/linear-algebra/
www.khanacademy.org/math/algebra  www.coursera.org/learn/machine-learning  www.ted.com/talks/how_languages_shape_thought  www.nationalgeographic.com/animals/mammals/
www.metmuseum.org/art/collection/search/436535  www.louvre.fr/en/explore  www.loc.gov/collections/civil-war-maps/  archive.org/details/texts
www.allrecipes.com/recipe/10813/chocolate-chip-cookies/  www.seriouseats.com/bread-baking-guide  www.marmiton.org/recettes/tarte-aux-pommes.aspx  cooking.nytimes.com/topics/soup
www.rei.com/learn/expert-advice/backpacking.html  www.ikea.com/gb/en/cat/bookcases-10382/  www.lonelyplanet.com/portugal/lisbon  www.timeout.com/london/theatre
www.rhs.org.uk/plants/tomatoes/grow-your-own  www.mayoclinic.org/diseases-conditions/asthma/  www.nhs.uk/conditions/measles/  kidshealth.org/en/parents/fever.html
www.imdb.com/title/tt0050083/  www.rottentomatoes.com/m/casablanca  www.goodreads.com/book/show/2657  www.poetryfoundation.org/poems/44272
www.mlb.com/standings  www.espn.com/soccer/table  www.fifa.com/tournaments/mens/worldcup  www.chess.com/openings/Sicilian-Defense
forum.woodworkers.org/threads/dovetail-joints.2231/  blog.hillsidefarm.net/2018/05/lambing-season  www.smithandsonsplumbing.co.uk/about  www.riverside-primary.sch.uk/term-dates
annas-kitchen-diary.blogspot.com/2012/03/rye-bread.html  travelnotes.wordpress.com/2015/07/20/hiking-in-norway/  www.stmarysparish.org/services  www.cityorchestra.org/concerts/2022
www.birdwatchers-club.org/sightings/may  localhistory.lancaster.net/mills.html  www.oldmaps.info/prague/1850  people.cs.uchicago.edu/~lee/papers/
www.openstreetmap.org/node/240109189  unicode.org/reports/tr15/  www.w3.org/TR/xml/  www.ietf.org/rfc/rfc2616.txt
www.weather.gov/forecast/boston  www.deutschlandfunk.de/nachrichten-100.html  www.cervantes.es/lengua_y_ensenanza/  www.larousse.fr/dictionnaires/francais
m.dailyherald.com/en/4821  shop.bergmann-ceramics.com/de/317.html  blog.lindenhof.net/de/2210  www.portofvalencia.com/es/noticias/98/
www.hotel-belvedere.com/fr/chambres  m.trainschedule.net/en/stations/44  notes.marcusbell.com/217  www.northshoreplayers.com/tickets/88
archive.kilkennypost.com/1998/7/  www.renaultclub.net/fr/forum/1204  docs.opencadtools.com/en/install.html  www.familydentistry-moore.com/team
""".split()
#: Pages to leave out, all made up; addresses are built like those above, so that words tell them apart: gambling, pills, adult pages, loans, fakes, trackers, link farms, pirated copies and fraud.
BLOCKED_URLS = """
www.royal-casino-slots.com/bonus/welcome  play-poker-online.org/free-chips  luckyspin777.biz/jackpot  bestbetting-tips.info/football/odds
www.megajackpot-lottery.top/winner  sportsbet-bonus.xyz/signup  roulette-strategy-win.com/secret  vegas-slots4free.net/play-now
online-blackjack-money.biz/deposit  betwin365.click/register?ref=8831  casino.goldrush-games.top/free-spins  freebets-today.info/promo-code
buy-viagra-cheap.com/order  canadian-pharmacy-24h.ru/cialis  discount-pills-online.biz/no-prescription  www.cheapmeds-rx.net/tramadol
weightloss-miracle-pill.com/buy-now  keto-diet-pills.top/trial  generic-levitra.info/cheap  steroids-shop.biz/anabolic
rx-drugstore-online.ru/xanax  male-enhancement-pills.xyz/offer  hot-xxx-videos.com/teen  free-porn-tube.net/watch/33812
sexy-webcam-girls.xyz/live  adult-dating-tonight.com/hookup  nude-celebs.biz/gallery  xxxmovies-hd.top/category/milf
escort-girls-city.info/rates  porn-pics-archive.ru/page/7  livesex-cams.click/join  hookup-singles-now.com/sexy
payday-loans-fast.com/apply  instant-cash-advance.net/bad-credit  no-credit-check-loan.info/approved  get-rich-quick-crypto.com/invest
bitcoin-doubler.biz/deposit  forex-profit-robot.top/signals  earn-money-fast-home.xyz/income  free-credit-score-now.click/offer
debt-relief-offer.info/apply-now  crypto-giveaway-bonus.com/claim  replica-rolex-watches.com/cheap  louisvuitton-outlet-sale.net/handbags
fake-id-maker.biz/order  cheap-jerseys-wholesale.ru/nfl  raybans-discount-outlet.top/sale  designer-replica-bags.info/gucci
ads.trackclick-media.com/click?id=991  adserver.bannerrotate.net/show.php  pixel.adtracker-sync.com/track.gif  popads-delivery.xyz/popunder
clickbank-affiliate-offers.com/hop  track.affiliate-clicks.info/redirect  syndication.adnetwork-serve.net/banner  promo.doubleads-exchange.top/imp
buy-backlinks-seo.com/cheap  free-link-directory.org/submit  seo-rank-booster.biz/links  article-spinner-spam.net/auto
guest-post-links.xyz/buy  comment-spam-bot.ru/download  www.linkfarm-exchange.com/partners  buy-instagram-followers.top/cheap
cracked-software-free.com/keygen  download-warez.ru/serial-crack  free-movies-torrent.org/download  mp3-download-free.click/album
windows-activator-crack.net/kms  full-version-keygen.info/download  watch-free-hd-stream.top/movie  apk-mod-hack.biz/unlimited-coins
secure-login-paypa1.com/verify-account  account-update-bank.xyz/login.php  your-prize-winner.click/claim-now  free-iphone-giveaway.top/survey
appleid-verify-support.info/signin  virus-alert-fix-pc.com/call-now  netflix-free-gift.xyz/claim  win-gift-card-now.biz/survey
you-wont-believe-this.click/shocking  doctors-hate-this-trick.com/miracle  celebrity-gossip-shock.info/viral  one-weird-trick.top/belly-fat
m.slots-jackpot-casino.com/en/4107  shop.herbal-pills-cheap.org/de/281.html  blog.best-online-bets.net/de/1920  www.adult-cams-free.com/es/videos/77/
www.poker-bonus-codes.org/fr/jeux  m.football-betting-odds.net/en/matches/31  ads.banner-clicks.com/406  www.cheap-replica-bags.com/sale/52
archive.porn-clips.org/2011/4/  www.sports-bets-forum.org/fr/forum/1877  docs.keygen-cracks.com/en/download.html  www.payday-cash-loans.com/apply
""".split()
BUCKETS = 1 << 18
#: Score from which a page is blocked. Cross-validation on the table makes fewest errors here, and pages in doubt stay.
BLOCKED_FROM = 0.65


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The table the default model learns from: ``url`` and ``label``, 1 for block."""
    rows = [(f"https://{address}", float(label)) for label, addresses in enumerate((ALLOWED_URLS, BLOCKED_URLS)) for address in addresses]
    return spark.createDataFrame(rows, "url string, label double")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    host = F.regexp_extract(url, r"^[\s\S]*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"^[\s\S]*?://[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def ngrams(text: Column, sizes: Sequence[int] = (2, 3, 4)) -> Column:
    """Character n-grams of ``text``; of a shorter text, the text itself."""

    def of_size(n: int) -> Column:
        places = F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(1)))
        return F.transform(places, lambda place: F.substring(text, place, F.lit(n)))

    return F.concat(*map(of_size, sizes))


def url_ngrams(host: Column, path: Column) -> Column:
    """Character n-grams of host and path, with marks where the host begins and ends. A leading ``www.`` tells nothing and is left out."""
    return ngrams(F.concat(F.lit("^"), F.regexp_replace(host, r"^www\.", ""), F.lit("$"), F.lower(path)))


def fit_url_model(labelled: DataFrame) -> PipelineModel:
    """Logistic regression on the hashed n-grams of ``url``, from rows with a ``label``."""
    terms = HashingTF(inputCol="grams", outputCol="features", numFeatures=BUCKETS, binary=True)
    model = LogisticRegression(regParam=0.01, maxIter=50, featuresCol="features", labelCol="label", probabilityCol="probability")
    return Pipeline(stages=[terms, model]).fit(labelled.select("label", url_ngrams(*url_parts(F.col("url"))).alias("grams")))


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null. A rule ``host/path`` fits its host, all subdomains, and paths that start with its path."""
    fitting = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, _, start = rule.partition("/")
        fitting.append(F.when(((host == domain) | host.endswith("." + domain)) & path.startswith("/" + start), F.lit(rule)))
    return F.coalesce(*fitting, F.lit(None).cast("string"))


def judge_urls(pages: DataFrame, rules: dict[str, str], model: PipelineModel | None = None) -> DataFrame:
    """One row per page: ``host``, ``path``, the ``rule`` that decides or null, and the ``verdict``, allow or block.

    ``rules`` maps ``host/path`` to its verdict. Without a rule the model decides; its ``score`` is the probability of
    block. A null URL, or one without ``://``, has empty parts and is judged by the model like any other. Repeated
    rows give repeated results. An empty table gives an empty result.
    """
    model = model or fit_url_model(labelled_urls(pages.sparkSession))
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    scored = model.transform(parts.withColumn("grams", url_ngrams(F.col("host"), F.col("path"))))
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]) if rules else F.create_map().cast("map<string,string>")
    learned = F.when(F.col("score") >= BLOCKED_FROM, "block").otherwise("allow")
    return (
        scored.withColumn("score", vector_to_array("probability")[1])
        .withColumn("rule", rule_for(F.col("host"), F.col("path"), rules))
        .select("page_id", "host", "path", "rule", F.coalesce(verdicts[F.col("rule")], learned).alias("verdict"), "score")
    )
